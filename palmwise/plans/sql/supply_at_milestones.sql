WITH m(milestone, month_date) AS (
    VALUES ('B20', DATE '2016-01-01'), ('B30', DATE '2020-01-01'), ('B35', DATE '2023-02-01'), ('B40', DATE '2024-10-01')
)
SELECT m.milestone, m.month_date, s.biodiesel_share_pct, s.industrial_consumption_1000mt, s.exports_1000mt,
    s.industrial_consumption_1000mt + s.exports_1000mt AS total_1000mt
FROM m JOIN indonesia_supply s ON m.month_date = s.month_date
