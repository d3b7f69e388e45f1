"""Input table schemas. All timestamp columns are TIMESTAMP_NTZ with values in UTC."""

AUDIO_COLUMNS = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Default genres for charts, also used to generate synthetic tracks.
MAIN_GENRES = ("rock", "pop", "electronic", "hip-hop", "jazz", "classical")

# Inclusive range of each air-quality measure.
MEASURE_RANGES = {
    "pm25": (0, 500),
    "pm10": (0, 600),
    "co": (0, 50),
    "no2": (0, 200),
    "o3": (0, 300),
    "temperature": (-20, 50),
    "humidity": (0, 100),
}

# Air-quality categories, ordered from best to worst.
QUALITY_FLAGS = ("good", "moderate", "unhealthy", "hazardous")

TABLE_SCHEMAS = {
    "user_history": """
        history_id BIGINT, user_id BIGINT, track_id STRING, track_name STRING, artist_name STRING,
        album_name STRING, played_at TIMESTAMP_NTZ, market STRING, fetched_at TIMESTAMP_NTZ""",
    "raw_tracks": """
        row_id BIGINT, track_id STRING, track_name STRING, artists ARRAY<STRING>, album STRING,
        release_date STRING, genre STRING, popularity INT, duration_ms BIGINT,
        is_explicit BOOLEAN, music_key INT, music_mode INT, danceability DOUBLE, energy DOUBLE,
        loudness DOUBLE, speechiness DOUBLE, acousticness DOUBLE, instrumentalness DOUBLE,
        liveness DOUBLE, valence DOUBLE, tempo DOUBLE""",
    "artist_profiles": """
        profile_id BIGINT, fetched_at TIMESTAMP_NTZ, artist_name STRING, mbid STRING, url STRING,
        image ARRAY<STRUCT<url: STRING, size: STRING>>,
        stats STRUCT<listeners: STRING, playcount: STRING>,
        tags STRUCT<tag: ARRAY<STRUCT<name: STRING, url: STRING>>>,
        bio STRUCT<summary: STRING, content: STRING>""",
    "catalog_artists": """
        record_id BIGINT, fetched_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, artist_id STRING,
        artist_name STRING, popularity INT, followers STRUCT<href: STRING, total: BIGINT>,
        genres ARRAY<STRING>, images ARRAY<STRUCT<url: STRING, height: INT, width: INT>>,
        external_urls STRUCT<web: STRING>, uri STRING""",
    "chart_polls": """
        dataset STRING, snapshot_epoch BIGINT, list_pos INT, artist_name STRING,
        track_name STRING, playcount STRING, listeners STRING""",
    "api_responses": """
        response_id BIGINT, call_id BIGINT, attempt INT, source_name STRING, api_method STRING,
        subject STRING, fetched_at TIMESTAMP_NTZ, http_status INT, duration_ms INT,
        payload STRING""",
    "api_pages": """
        page_id BIGINT, run_id BIGINT, page_start INT, attempt INT, fetched_at TIMESTAMP_NTZ,
        http_status INT, payload STRING""",
    "landed_files": "file_path STRING, landed_at TIMESTAMP_NTZ, content STRING",
    "raw_data": "id BIGINT, data_content STRING, file_name STRING, loaded_at TIMESTAMP_NTZ",
    "staging_changes": """
        change_id BIGINT, change_type STRING, target_id BIGINT, data_content STRING,
        file_name STRING, changed_at TIMESTAMP_NTZ""",
    "user_requests": """
        request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ, kind STRING,
        query_text STRING, artist_name STRING, max_rows INT, from_ts BIGINT, to_ts BIGINT""",
    "sensor_readings": """
        reading_id BIGINT, location_id BIGINT, sensor_id STRING, measured_at TIMESTAMP_NTZ,
        pm25 DOUBLE, pm10 DOUBLE, co DOUBLE, no2 DOUBLE, o3 DOUBLE, temperature DOUBLE,
        humidity DOUBLE, quality_flag STRING""",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
