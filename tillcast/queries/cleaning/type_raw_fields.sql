SELECT
    * EXCLUDE (amount) REPLACE (amount AS sales),
    sales IS NOT NULL AND amount IS NULL AS junk_sales
FROM {{comparable_rows}}
