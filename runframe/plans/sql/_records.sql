select distinct * from _uploads where logged_at is not null and n_readings > 0
