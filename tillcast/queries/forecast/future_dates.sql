SELECT baseline.*, step, anchor_date + step AS date
FROM {{daily_baseline}} AS baseline, {{growth_steps}}
