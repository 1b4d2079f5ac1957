-- with: history
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY train_id, rowtime
                                            ORDER BY "partition" DESC, "offset" DESC, pos DESC) AS rn
               FROM history) WHERE rn = 1
