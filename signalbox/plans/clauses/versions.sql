-- with: recs
SELECT DISTINCT
    concat_ws('/', coalesce(json_extract_string(s, '$.JsonScheduleV1.CIF_train_uid'), ''), coalesce(json_extract_string(s, '$.JsonScheduleV1.schedule_start_date'), ''),
              coalesce(json_extract_string(s, '$.JsonScheduleV1.CIF_stp_indicator'), '')) AS schedule_key,
    CASE json_extract_string(s, '$.JsonScheduleV1.train_status') WHEN 'B' THEN 'Bus (Permanent)' WHEN 'F' THEN 'Freight (Permanent - WTT)' WHEN 'P' THEN 'Passenger & Parcels (Permanent - WTT)' WHEN 'S' THEN 'Ship (Permanent)' WHEN 'T' THEN 'Trip (Permanent)' WHEN '1' THEN 'STP Passenger & Parcels' WHEN '2' THEN 'STP Freight' WHEN '3' THEN 'STP Trip' WHEN '4' THEN 'STP Ship' WHEN '5' THEN 'STP Bus' END AS train_status,
    CASE json_extract_string(s, '$.JsonScheduleV1.schedule_segment.CIF_power_type') WHEN 'D' THEN 'Diesel' WHEN 'DEM' THEN 'Diesel Electric Multiple Unit' WHEN 'DMU' THEN 'Diesel Mechanical Multiple Unit' WHEN 'E' THEN 'Electric' WHEN 'ED' THEN 'Electro-Diesel' WHEN 'EML' THEN 'EMU plus D, E, ED locomotive' WHEN 'EMU' THEN 'Electric Multiple Unit' WHEN 'HST' THEN 'High Speed Train' END AS power_type,
    CASE json_extract_string(s, '$.JsonScheduleV1.schedule_segment.CIF_train_class') WHEN 'B' THEN 'First and standard' WHEN '' THEN 'First and standard' WHEN 'S' THEN 'Standard only' END AS seating_classes,
    CASE json_extract_string(s, '$.JsonScheduleV1.schedule_segment.CIF_reservations') WHEN 'A' THEN 'Reservations compulsory' WHEN 'E' THEN 'Reservations for bicycles essential' WHEN 'R' THEN 'Reservations recommended' WHEN 'S' THEN 'Reservations possible from any station' END AS reservations,
    CASE json_extract_string(s, '$.JsonScheduleV1.schedule_segment.CIF_sleepers') WHEN 'B' THEN 'First and standard class' WHEN 'F' THEN 'First Class only' WHEN 'S' THEN 'Standard class only' END AS sleeping_accomodation,
    CASE json_extract_string(s, '$.JsonScheduleV1.schedule_segment.CIF_train_category') WHEN 'OL' THEN 'Ordinary Passenger Trains: London Underground/Metro Service' WHEN 'OU' THEN 'Ordinary Passenger Trains: Unadvertised Ordinary Passenger' WHEN 'OO' THEN 'Ordinary Passenger Trains: Ordinary Passenger' WHEN 'OS' THEN 'Ordinary Passenger Trains: Staff Train' WHEN 'OW' THEN 'Ordinary Passenger Trains: Mixed' WHEN 'XC' THEN 'Express Passenger Trains: Channel Tunnel' WHEN 'XD' THEN 'Express Passenger Trains: Sleeper (Europe Night Services)' WHEN 'XI' THEN 'Express Passenger Trains: International' WHEN 'XR' THEN 'Express Passenger Trains: Motorail' WHEN 'XU' THEN 'Express Passenger Trains: Unadvertised Express' WHEN 'XX' THEN 'Express Passenger Trains: Express Passenger' WHEN 'XZ' THEN 'Express Passenger Trains: Sleeper (Domestic)' WHEN 'BR' THEN 'Buses & Ships: Bus – Replacement due to engineering work' WHEN 'BS' THEN 'Buses & Ships: Bus – WTT Service' WHEN 'SS' THEN 'Buses & Ships: Ship' WHEN 'EE' THEN 'Empty Coaching Stock Trains: Empty Coaching Stock (ECS)' WHEN 'EL' THEN 'Empty Coaching Stock Trains: ECS, London Underground/Metro Service' WHEN 'ES' THEN 'Empty Coaching Stock Trains: ECS & Staff' WHEN 'JJ' THEN 'Parcels and Postal Trains: Postal' WHEN 'PM' THEN 'Parcels and Postal Trains: Post Office Controlled Parcels' WHEN 'PP' THEN 'Parcels and Postal Trains: Parcels' WHEN 'PV' THEN 'Parcels and Postal Trains: Empty NPCCS' WHEN 'DD' THEN 'Departmental Trains: Departmental' WHEN 'DH' THEN 'Departmental Trains: Civil Engineer' WHEN 'DI' THEN 'Departmental Trains: Mechanical & Electrical Engineer' WHEN 'DQ' THEN 'Departmental Trains: Stores' WHEN 'DT' THEN 'Departmental Trains: Test' WHEN 'DY' THEN 'Departmental Trains: Signal & Telecommunications Engineer' WHEN 'ZB' THEN 'Light Locomotives: Locomotive & Brake Van' WHEN 'ZZ' THEN 'Light Locomotives: Light Locomotive' WHEN 'J2' THEN 'Railfreight Distribution: RfD Automotive (Components)' WHEN 'H2' THEN 'Railfreight Distribution: RfD Automotive (Vehicles)' WHEN 'J3' THEN 'Railfreight Distribution: RfD Edible Products (UK Contracts)' WHEN 'J4' THEN 'Railfreight Distribution: RfD Industrial Minerals (UK Contracts)' WHEN 'J5' THEN 'Railfreight Distribution: RfD Chemicals (UK Contracts)' WHEN 'J6' THEN 'Railfreight Distribution: RfD Building Materials (UK Contracts)' WHEN 'J8' THEN 'Railfreight Distribution: RfD General Merchandise (UK Contracts)' WHEN 'H8' THEN 'Railfreight Distribution: RfD European' WHEN 'J9' THEN 'Railfreight Distribution: RfD Freightliner (Contracts)' WHEN 'H9' THEN 'Railfreight Distribution: RfD Freightliner (Other)' WHEN 'A0' THEN 'Trainload Freight: Coal (Distributive)' WHEN 'E0' THEN 'Trainload Freight: Coal (Electricity) MGR' WHEN 'B0' THEN 'Trainload Freight: Coal (Other) and Nuclear' WHEN 'B1' THEN 'Trainload Freight: Metals' WHEN 'B4' THEN 'Trainload Freight: Aggregates' WHEN 'B5' THEN 'Trainload Freight: Domestic and Industrial Waste' WHEN 'B6' THEN 'Trainload Freight: Building Materials (TLF)' WHEN 'B7' THEN 'Trainload Freight: Petroleum Products' WHEN 'H0' THEN 'Railfreight Distribution (Channel Tunnel): RfD European Channel Tunnel (Mixed Business)' WHEN 'H1' THEN 'Railfreight Distribution (Channel Tunnel): RfD European Channel Tunnel Intermodal' WHEN 'H3' THEN 'Railfreight Distribution (Channel Tunnel): RfD European Channel Tunnel Automotive' WHEN 'H4' THEN 'Railfreight Distribution (Channel Tunnel): RfD European Channel Tunnel Contract Services' WHEN 'H5' THEN 'Railfreight Distribution (Channel Tunnel): RfD European Channel Tunnel Haulmark' WHEN 'H6' THEN 'Railfreight Distribution (Channel Tunnel): RfD European Channel Tunnel Joint Venture' END AS train_category,
    json_extract_string(stops, '$[0].tiploc_code') AS origin_tiploc_code,
    json_extract_string(stops, '$[0].public_departure') AS origin_public_departure_time,
    json_extract_string(stops, '$[0].platform') AS origin_platform,
    json_extract_string(stops, '$[#-1].tiploc_code') AS destination_tiploc_code,
    json_extract_string(stops, '$[#-1].public_arrival') AS destination_public_arrival_time,
    json_extract_string(stops, '$[#-1].platform') AS destination_platform,
    CAST(CASE WHEN json_type(stops) = 'ARRAY' THEN json_array_length(stops) END AS INTEGER) AS num_stops,
    landed_at AS version_time, line_no
FROM recs
