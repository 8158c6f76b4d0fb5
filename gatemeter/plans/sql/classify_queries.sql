SELECT request_id, category FROM ($featured)
