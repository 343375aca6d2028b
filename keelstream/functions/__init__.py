"""User functions: scalar, table, aggregate and table-aggregate functions, partition maps and keyed processes."""
