"""Sources: landed tables, import CSV files, JDBC views, SQL files, registry text."""
