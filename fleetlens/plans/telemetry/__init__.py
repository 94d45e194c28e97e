"""Jobs that update the telemetry tables from check-ins and audit them."""
