-- Each ticket once, with the UTC month in which it was opened.
SELECT DISTINCT *, strftime(make_timestamp(epoch_us(opened_at)), '%Y-%m') AS metric_month
FROM raw_support_tickets
