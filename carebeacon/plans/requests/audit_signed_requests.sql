-- uses: judged_requests
SELECT request_id, status, detail FROM judged_requests
