SELECT position, region, total_sales FROM {{region_summary}}
