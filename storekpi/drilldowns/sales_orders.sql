SELECT * FROM salesorders
