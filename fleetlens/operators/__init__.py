"""DataFrame transformations that are independent of table paths. ``fleetlens.plans`` composes them into pipelines."""
