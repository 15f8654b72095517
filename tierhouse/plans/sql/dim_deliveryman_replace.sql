SELECT deliveryman_id AS id, name FROM couriers
