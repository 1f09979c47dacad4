SELECT * FROM product_factors
WHERE len(features) > 0 AND len([x FOR x IN features IF isfinite(x)]) = len(features)
