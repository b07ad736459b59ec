"""Storage I/O for tables, deliveries, exports, the audit log and scratch space."""
