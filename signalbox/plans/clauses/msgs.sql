-- with: env
SELECT "partition", "offset", rowtime, pos, arr[pos] AS m
FROM env, LATERAL (SELECT unnest(generate_series(1, len(env.arr))) AS pos)
WHERE json_type(arr[pos]) = 'OBJECT'
