WITH {prelude},
lags AS (SELECT batch_date, CAST(date_diff('day', CAST(event_time AS DATE), batch_date) AS INTEGER) AS lag_days FROM features),
per AS (SELECT batch_date, lag_days, count(*) AS n_rows FROM lags GROUP BY batch_date, lag_days),
tot AS (SELECT batch_date, count(*) AS valid_rows FROM lags GROUP BY batch_date)
SELECT per.batch_date, lag_days, n_rows, n_rows / valid_rows AS share
FROM per JOIN tot USING (batch_date) WHERE lag_days <> 0
