SELECT line_id, sales, sale_size FROM {{enrich_lines}}
