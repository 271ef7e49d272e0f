select month, key, layout, 'JC-' || month || '.csv' as file_name from route_by_header
