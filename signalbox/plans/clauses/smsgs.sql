-- with: senv
SELECT "partition", "offset", rowtime, pos, arr[pos] AS m
FROM senv, LATERAL (SELECT unnest(generate_series(1, len(senv.arr))) AS pos)
WHERE json_type(arr[pos]) = 'OBJECT'
