SELECT fetch_id, block_index, body, is_valid, record_type FROM blocks
