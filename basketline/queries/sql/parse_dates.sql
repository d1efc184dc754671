SELECT line_id, sent.change_date, date FROM $parsed_feed
