"""Generic DataFrame operators, independent of the employee schema: columns, keys and limits are arguments."""
