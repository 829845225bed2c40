-- Each product event once, with its UTC day and its entry in the feature catalogue.
SELECT *, make_timestamp(epoch_us(event_at))::DATE AS usage_date
FROM (SELECT DISTINCT * FROM raw_usage_events)
LEFT JOIN product_features USING (feature_code)
