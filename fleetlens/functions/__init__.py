"""Column expressions. All run in the JVM except those in ``yaml_keys``, ``package_json`` and ``unicode``."""
