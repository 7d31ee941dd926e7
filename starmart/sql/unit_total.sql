coalesce(sum(quantity), 0)::BIGINT
