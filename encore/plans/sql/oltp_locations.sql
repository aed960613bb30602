SELECT * FROM locations
