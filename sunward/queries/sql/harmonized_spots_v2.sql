SELECT s.*, aquarium_cnt, zoo_cnt, korean_restaurant_cnt FROM harmonized_spots s JOIN attractions USING (geo_id)
