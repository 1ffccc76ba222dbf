SELECT * FROM silver_establishments
