"""Query plans over the usage table: the audit views and the reports built on them."""
