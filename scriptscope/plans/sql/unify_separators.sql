-- uses: unified
SELECT id, character, unified FROM unified
