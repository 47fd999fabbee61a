WITH {{ shared/sales }}
SELECT * FROM sold
