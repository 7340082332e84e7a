SELECT * FROM {{current_closes}} WHERE abs(price_move) > 0.10::DOUBLE
