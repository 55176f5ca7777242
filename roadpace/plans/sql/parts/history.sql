-- Every observation, typed, with its side of the split.
WITH raw AS (SELECT * FROM observations)
SELECT *,
       (('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT % 100)::INT AS bucket,
       CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM (${typed})
