-- Distinct marketing cluster labels.
SELECT DISTINCT Cluster FROM member_targeting
