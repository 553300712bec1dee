SELECT * FROM last_early_alerts
