SELECT 'quarterly_sales' AS report, count(DISTINCT (year, quarter)) AS row_count FROM sales
UNION ALL SELECT 'yoy_growth', count(DISTINCT (year, month)) FROM sales
UNION ALL SELECT 'drilldown_month', count(DISTINCT month) FROM sales WHERE year = 2017
UNION ALL SELECT 'drilldown_day', count(DISTINCT full_date) FROM sales WHERE (year, month) = (2017, 9)
UNION ALL SELECT 'drilldown_items', count(*) FROM sales WHERE full_date = DATE '2017-01-09'
UNION ALL SELECT 'rollup_quarter', count(DISTINCT (year, quarter)) FROM sales
UNION ALL SELECT 'weekday_performance', count(DISTINCT isodow(full_date)) FROM sales
UNION ALL SELECT 'daily_growth', count(DISTINCT full_date) FROM this_week
UNION ALL SELECT 'bottleneck_orders', least(count(*), 20) FROM overdue
UNION ALL SELECT 'top_categories_by_units', least(count(DISTINCT [category_name]), 10)
FROM this_week JOIN products USING (product_key)
