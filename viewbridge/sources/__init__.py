"""Sources: relational databases over JDBC and their lake copies."""
