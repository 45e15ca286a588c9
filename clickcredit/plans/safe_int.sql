-- needs: label_target_id
SELECT DISTINCT target_id,
       CASE WHEN regexp_full_match(target_id, '[+-]?[0-9]+') THEN TRY_CAST(target_id AS BIGINT) END AS target_num
FROM label_target_id WHERE target_id IS NOT NULL
