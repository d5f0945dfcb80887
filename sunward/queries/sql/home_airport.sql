SELECT content ->> '$.airport' AS airport FROM stage_files WHERE path = 'main/home.json'
