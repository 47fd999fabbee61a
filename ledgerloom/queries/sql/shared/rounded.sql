-- The fraction cents / divisor as money, halves away from zero.
((sign(cents) * ((2 * abs(cents) + divisor) // (2 * divisor)))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
