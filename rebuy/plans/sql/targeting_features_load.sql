-- The targeting feature file without its row index.
SELECT MemberID, TotalQ, TotalScore, Cluster, Freqs, AvgBasket, DaysSinceLast, Segment
FROM member_targeting
