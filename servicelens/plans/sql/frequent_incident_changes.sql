SELECT * FROM (@incidents_near_change@) WHERE amount > 2
