SELECT booking_id, feature, children, (x - mean) / sd AS scaled
FROM hotel_raw_features JOIN hotel_recipe_prep USING (feature)
WHERE kept
