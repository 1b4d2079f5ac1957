"""Schemas of the feed messages and column lists of the output tables."""

from pyspark.sql.types import (
    ArrayType, DoubleType, StringType, StructField, StructType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


POINT = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])

# Movement-feed message: every leaf is read as text; numbers become their text.
MOVEMENT_HEADER = _strings("msg_type", "msg_queue_timestamp", "original_data_source", "source_system_id")
MOVEMENT_BODY = _strings(
    # shared by several message types
    "train_id", "toc_id", "train_service_code", "loc_stanox",
    # 0001 activation
    "train_uid", "schedule_start_date", "schedule_end_date", "schedule_type", "schedule_source",
    "tp_origin_timestamp", "creation_timestamp", "origin_dep_timestamp", "d1266_record_number",
    "sched_origin_stanox", "train_call_mode", "tp_origin_stanox", "schedule_wtt_id", "train_call_type",
    # 0002 cancellation and 0005 reinstatement
    "train_file_address", "orig_loc_stanox", "dep_timestamp", "canx_timestamp", "canx_reason_code",
    "orig_loc_timestamp", "canx_type", "reinstatement_timestamp",
    # 0003 movement
    "actual_timestamp", "gbtt_timestamp", "planned_timestamp", "auto_expected", "correction_ind",
    "delay_monitoring_point", "direction_ind", "division_code", "event_source", "event_type",
    "next_report_run_time", "next_report_stanox", "offroute_ind", "planned_event_type", "platform",
    "reporting_stanox", "route", "timetable_variation", "train_terminated", "variation_status",
)
MOVEMENT_MESSAGE = StructType([
    StructField("header", MOVEMENT_HEADER),
    StructField("body", MOVEMENT_BODY),
])

# Signalling message: one wrapper key per message kind.
SIGNAL_WRAPPERS = ("CA_MSG", "CB_MSG", "CC_MSG", "CT_MSG", "SF_MSG", "SG_MSG", "SH_MSG", "CH_MSG")
_SIGNAL_FIELDS = _strings("msg_type", "time", "area_id", "from", "to", "descr", "report_time",
                          "address", "data")
SIGNAL_MESSAGE = StructType([StructField(w, _SIGNAL_FIELDS) for w in SIGNAL_WRAPPERS])

# Timetable line: one object whose single key is the record kind.
SCHEDULE_STOP = _strings("tiploc_code", "public_departure", "public_arrival", "platform", "arrival", "departure")
SCHEDULE_SEGMENT = StructType([
    StructField("CIF_power_type", StringType()),
    StructField("CIF_train_class", StringType()),
    StructField("CIF_reservations", StringType()),
    StructField("CIF_sleepers", StringType()),
    StructField("CIF_train_category", StringType()),
    StructField("schedule_location", ArrayType(SCHEDULE_STOP)),
])
SCHEDULE_RECORD = StructType([
    StructField("CIF_train_uid", StringType()),
    StructField("schedule_start_date", StringType()),
    StructField("schedule_end_date", StringType()),
    StructField("schedule_days_runs", StringType()),
    StructField("CIF_stp_indicator", StringType()),
    StructField("train_status", StringType()),
    StructField("transaction_type", StringType()),
    StructField("schedule_segment", SCHEDULE_SEGMENT),
])
TIPLOC_RECORD = _strings("transaction_type", "tiploc_code", "nalco", "naloc", "stanox", "crs_code",
                         "description", "tps_description")
ASSOCIATION_RECORD = _strings("transaction_type", "main_train_uid", "assoc_train_uid", "assoc_start_date", "assoc_end_date",
                              "assoc_days", "date_indicator", "location", "CIF_stp_indicator")
TIMETABLE_LINE = StructType([
    StructField("JsonAssociationV1", ASSOCIATION_RECORD),
    StructField("JsonScheduleV1", SCHEDULE_RECORD),
    StructField("TiplocV1", TIPLOC_RECORD),
])

# Output column lists, in table order.
LOCATIONS_COLUMNS = ["tiploc", "name", "description", "location_id", "crs", "nlc", "stanox",
                     "lat_lon", "notes", "is_off_network", "timing_point_type"]
LOCATIONS_BY_STANOX_COLUMNS = ["stanox", "description", "lat_lon"]
CANCELLATION_REASON_COLUMNS = ["canx_reason_code", "canx_reason", "canx_abbrev"]
TOC_CODES_COLUMNS = ["company_name", "business_code", "toc_id", "atoc_code"]
TIPLOC_COLUMNS = ["tiploc_code", "nalco", "stanox", "crs_code", "description", "tps_description"]
SCHEDULE_COLUMNS = [
    "schedule_key", "train_status", "power_type", "seating_classes", "reservations",
    "sleeping_accomodation", "train_category", "origin_tiploc_code", "origin_public_departure_time",
    "origin_platform", "destination_tiploc_code", "destination_public_arrival_time",
    "destination_platform", "num_stops",
]

HEADER_COLUMNS = ["msg_queue_timestamp", "msg_type", "original_data_source", "source_system_id"]

# Route columns an activation takes from its schedule and the locations lookup.
ROUTE_COLUMNS = [
    "schedule_num_stops", "train_status", "power_type", "seating_classes", "reservations",
    "sleeping_accomodation", "train_category", "origin_tiploc_code", "origin_description",
    "origin_lat_lon", "origin_public_departure_time", "origin_platform", "destination_tiploc_code",
    "destination_description", "destination_lat_lon", "destination_public_arrival_time",
    "destination_platform",
]

ACTIVATION_COLUMNS = [
    "train_id", "schedule_key", *HEADER_COLUMNS, "schedule_source", "tp_origin_timestamp",
    "schedule_type", "creation_timestamp", "origin_dep_timestamp", "toc_id", "toc",
    "d1266_record_number", "train_service_code", "sched_origin_stanox", "train_uid",
    "train_call_mode", "schedule_start_date", "tp_origin_stanox", "schedule_wtt_id",
    "train_call_type", "schedule_end_date", "sched_origin_desc", "lat_lon", *ROUTE_COLUMNS,
]

# Activation columns copied onto every movement, cancellation and reinstatement;
# train_service_code_02 is the activation's service code.
EVENT_ACTIVATION_COLUMNS = [
    "schedule_source", "tp_origin_timestamp", "schedule_type", "creation_timestamp",
    "origin_dep_timestamp", "d1266_record_number", "train_service_code_02", "sched_origin_stanox",
    "train_uid", "train_call_mode", "tp_origin_stanox", "schedule_wtt_id", "train_call_type",
    "schedule_end_date", "schedule_key", "sched_origin_desc", *ROUTE_COLUMNS,
]

MOVEMENT_COLUMNS = [
    "msg_key", *HEADER_COLUMNS, "actual_timestamp", "auto_expected", "correction_ind",
    "delay_monitoring_point", "direction_ind", "division_code", "event_source", "event_type",
    "gbtt_timestamp", "late_ind", "loc_stanox", "mvt_description", "mvt_lat_lon",
    "next_report_run_time", "next_report_stanox", "offroute_ind", "planned_event_type",
    "planned_timestamp", "platform", "reporting_stanox", "route", "timetable_variation", "toc_id",
    "toc", "train_id", "train_service_code", "train_terminated", "variation_status", "variation",
    *EVENT_ACTIVATION_COLUMNS,
]

CANCELLATION_COLUMNS = [
    *HEADER_COLUMNS, "train_file_address", "train_service_code", "orig_loc_stanox", "toc_id", "toc",
    "dep_timestamp", "loc_stanox", "canx_timestamp", "canx_reason_code", "canx_reason", "train_id",
    "orig_loc_timestamp", "canx_type", "cancellation_location", "cancellation_lat_lon",
    *EVENT_ACTIVATION_COLUMNS,
]

REINSTATEMENT_COLUMNS = [
    *HEADER_COLUMNS, "train_file_address", "train_service_code", "orig_loc_stanox", "toc_id", "toc",
    "dep_timestamp", "loc_stanox", "reinstatement_timestamp", "train_id", "orig_loc_timestamp",
    "canx_type", "cancellation_location", "cancellation_lat_lon", *EVENT_ACTIVATION_COLUMNS,
]

DESCRIBER_COLUMNS = ["msg_type", "time", "area_id", "from_berth", "to_berth", "description",
                     "report_time", "address", "data"]

# Position of a message in its log: used wherever "later wins" must be decided.
MESSAGE_ORDER = ["rowtime", "partition", "offset", "pos"]
