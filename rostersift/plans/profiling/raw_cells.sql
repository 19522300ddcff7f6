-- One row per cell of the current extract.
SELECT * FROM employees_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
