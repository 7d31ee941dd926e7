coalesce(sum(gross), 0)::DECIMAL(28, 2)
