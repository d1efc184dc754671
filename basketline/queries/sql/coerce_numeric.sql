SELECT line_id, sent.price, feed.price AS number FROM $parsed_feed feed
