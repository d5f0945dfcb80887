SELECT iata, city FROM airport_records WHERE branch = 'main'
