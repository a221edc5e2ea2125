SELECT * FROM {{kpi_overview}} WHERE date_key BETWEEN '2017-11-01' AND '2017-11-30'
