SELECT
    window_start,
    district AS msg_key,
    to_json({
        'schema': {'type': 'struct', 'optional': false, 'version': 1, 'fields': [
            {'field': 'window_start', 'type': 'string', 'optional': false},
            {'field': 'window_end', 'type': 'string', 'optional': false},
            {'field': 'district', 'type': 'string', 'optional': false},
            {'field': 'fbi_index_crimes', 'type': 'int64', 'optional': false},
            {'field': 'total_crimes', 'type': 'int64', 'optional': false},
            {'field': 'fbi_percentage', 'type': 'float', 'optional': false}
        ]},
        'payload': {
            'window_start': strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
            'window_end': strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'),
            'district': district,
            'fbi_index_crimes': fbi_index_crimes,
            'total_crimes': total_crimes,
            'fbi_percentage': fbi_percentage
        }
    })::VARCHAR AS msg_value
FROM archive_shares
WHERE fbi_percentage > 60
