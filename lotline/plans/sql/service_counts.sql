-- uses: described_services
SELECT handle AS Handle,
       CASE WHEN count(descr) = count(*) THEN count(*) FILTER (descr = 'Building Board Up') END AS BoardUp,
       count(*) - count(*) FILTER (descr IN ('Spraying', 'Seeding', 'Balance Cancellation', 'Interest')) AS ForServCnt,
       CASE WHEN count(descr) = count(*) THEN count(*) FILTER (descr = 'Vacant Building Registration') END AS VacReg,
       CASE WHEN count(descr) = count(*) THEN count(*) FILTER (descr = 'Vacant Building Penalty') END AS VacPnlty
FROM described_services
GROUP BY handle
