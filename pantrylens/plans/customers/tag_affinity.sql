WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS fans FROM likes)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_customers, a.fans AS customers_a, b.fans AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM likes) / (a.fans * b.fans) AS lift
FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.fans, b.fans
