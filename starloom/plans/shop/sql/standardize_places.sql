SELECT row_no, city, region FROM standard_place_names WHERE source = 'delivery'
