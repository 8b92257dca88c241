floor((epoch_us($2::TIMESTAMP) - epoch_us($1::TIMESTAMP)) / 86400000000)::BIGINT
