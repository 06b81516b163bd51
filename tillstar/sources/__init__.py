"""Where data comes from and goes to: landed tables, CSV uploads, the
published warehouse runs and JDBC databases."""
