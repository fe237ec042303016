-- Each customer's score and level at two moments, a year apart, against that moment's own quartile edges.
WITH moments AS (SELECT * FROM (VALUES ('before', TIMESTAMP '2017-10-17 00:00:00'), ('after', TIMESTAMP '2018-10-17 00:00:00')) t(name, moment)),
metrics AS (
  SELECT name, customer_id, floor(epoch_us(moment - max(purchase_time)) / 86400000000) AS recency, count(order_id) AS frequency,
         sum(unit_price * quantity) AS monetary
  FROM ({retail_valid}) JOIN moments ON purchase_time < moment WHERE customer_id IS NOT NULL GROUP BY name, customer_id, moment),
edges AS (
  SELECT name, quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS er, quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS ef,
         quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS em
  FROM metrics GROUP BY name),
scored AS (
  SELECT name, customer_id, CAST(6 - len(list_filter(er, lambda e: recency > e)) + len(list_filter(ef, lambda e: frequency > e))
                                 + len(list_filter(em, lambda e: CAST(monetary AS DOUBLE) > e)) AS INTEGER) AS score
  FROM metrics JOIN edges USING (name)),
levels AS (SELECT *, CASE WHEN score >= 10 THEN 'High' WHEN score >= 6 THEN 'Medium' ELSE 'Low' END AS level FROM scored)
SELECT a.customer_id, b.score AS score_before, b.level AS level_before, a.score AS score_after, a.level AS level_after
FROM levels a LEFT JOIN levels b ON b.customer_id = a.customer_id AND b.name = 'before'
WHERE a.name = 'after'
