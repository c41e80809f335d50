"""DataFrame operators of the load-forecasting workload."""
