SELECT
    window_start, primary_description, district,
    concat_ws('_', year_month, primary_description, district) AS msg_key,
    to_json({
        'schema': {'type': 'struct', 'optional': false, 'version': 1, 'fields': [
            {'field': 'year_month', 'type': 'string', 'optional': false},
            {'field': 'primary_description', 'type': 'string', 'optional': false},
            {'field': 'district', 'type': 'string', 'optional': false},
            {'field': 'total_crimes', 'type': 'int32', 'optional': false},
            {'field': 'arrest_count', 'type': 'int32', 'optional': false},
            {'field': 'domestic_count', 'type': 'int32', 'optional': false},
            {'field': 'fbi_index_count', 'type': 'int32', 'optional': false}
        ]},
        'payload': struct_pack(
            year_month, primary_description, district, total_crimes, arrest_count, domestic_count, fbi_index_count
        )
    })::VARCHAR AS msg_value
FROM archive_rollups
