-- Every member version with its membership number; unusable number text gives NULL and valid = false.
SELECT member_id, num AS membership_number, num IS NOT NULL AS valid
FROM (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
)
