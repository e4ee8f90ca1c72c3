"""Table sources: landed pages, alert rules, the snapshot table, JDBC."""
