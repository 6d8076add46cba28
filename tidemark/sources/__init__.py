"""Sources: landed tables, relational tables over JDBC, and paged REST APIs."""
