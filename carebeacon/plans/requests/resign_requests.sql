-- uses: request_signatures
SELECT request_id, epoch_seconds, body_sha256, signature
FROM request_signatures WHERE secret = 'demo-secret-next'
