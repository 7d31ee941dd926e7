coalesce(sum(net), 0)::DECIMAL(28, 2)
