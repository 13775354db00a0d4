-- The files of all three sources; each key is paired with the name of its table.
SELECT {'source': 'play_files', 'key': object_key} AS object_key, body FROM play_files
UNION ALL
SELECT {'source': 'song_files', 'key': object_key}, body FROM song_files
UNION ALL
SELECT {'source': 'user_files', 'key': object_key}, body FROM user_files
