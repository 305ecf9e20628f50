SELECT * FROM edition_bookings WHERE source_tag = 'history'
