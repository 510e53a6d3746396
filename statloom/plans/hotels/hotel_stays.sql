SELECT booking_id, arrival_date_year,
       if(b.children::BIGINT + babies > 0, 'children', 'none') AS children,
       hotel, arrival_date_month, meal,
       if(required_car_parking_spaces > 0, 'parking', 'none') AS parking,
       adr, adults, total_of_special_requests, stays_in_week_nights, stays_in_weekend_nights
FROM hotel_bookings b
WHERE is_canceled = 0
